from larderline.cli import main

main()
